"""Table operators: pure DataFrame -> DataFrame functions usable with ``df.transform``."""
