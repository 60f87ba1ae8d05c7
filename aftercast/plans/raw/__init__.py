"""Raw table maintenance, the wide KMA table, and reports on provider responses."""
