"""Small statistical models, trained and scored with joins and aggregations."""
