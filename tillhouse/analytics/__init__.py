"""Reports on revenue, products, customers and behaviour."""
