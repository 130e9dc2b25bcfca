"""Read-only analytical queries on orders, products and customers."""
