"""Rules that read attributes out of listing titles, as native column expressions."""
