"""Analytics on the loaded data: sales, order lifecycle and denormalized order documents."""
