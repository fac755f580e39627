"""Licence texts and notices to look for, with the phrases that tell similar ones apart."""

from __future__ import annotations

# Phrases that name a licence; they count only where they stand word for word.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Licences with versions that are only told apart by a word of their name and a number.
GNU = {"gpl": ("General", ("1", "2", "3")), "lgpl": ("Lesser General", ("2.1", "3")), "agpl": ("Affero General", ("3",))}


def _gnu_notices() -> list[tuple[str, str, tuple[str, ...]]]:
    found = []
    for short, (name, versions) in GNU.items():
        first = "GNU " + name.split()[0]
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            licence = f"GNU {name} Public License"
            found += [
                (f"{licence} version {version}", label, (first, "License version", f"version {version}")),
                (f"{licence} v{version}", label, (first, f"License v{version}")),
                (f"version {version} of the {licence}", label, (f"version {version}", "of the GNU", first)),
                (
                    f"under the terms of the {licence} as published by the Free Software Foundation, either version {version} of the License",
                    label,
                    (first, f"version {version}", f"{version.split('.')[-1]} of the"),
                ),
            ]
    return found


# (text, label, phrases of at most three words that it can't do without). Other words may differ a little.
NOTICES = (
    (MIT, "mit", ()),
    (ISC, "isc", ()),
    (BSD_CONDITIONS + BSD_DISCLAIMER, "bsd-2-clause", ("distribution this software",)),
    (BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER, "bsd-3-clause", ("endorse or promote",)),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit", ()),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc", ()),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd", ()),
    ("Apache License, Version 2.0", "apache-2.0", ("Apache License", "Version 2.0")),
    ("GNU Lesser General Public License", "lgpl", ("GNU Lesser", "Public License")),
    ("GNU Affero General Public License", "agpl", ("GNU Affero", "Public License")),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl", ("Mozilla Public License",)),
    ("the terms of the Mozilla Public License, v. 2.0", "mpl-2.0", ("Mozilla Public License", "v. 2.0")),
    ("This work is licensed under a Creative Commons Attribution", "cc-by", ("Creative Commons Attribution",)),
    *_gnu_notices(),
)
