"""Read-only reports on the feeds, the catalogue, submitters, stores, products and the programme."""
