"""Registry queries: views, reports, listings, lookups and analyses."""
