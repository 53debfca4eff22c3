"""DataFrame transformations with no dependency on storage paths or the system clock."""
