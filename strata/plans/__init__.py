"""Layer jobs (Bronze, Silver, Gold, maintenance) and the named warehouse queries."""
