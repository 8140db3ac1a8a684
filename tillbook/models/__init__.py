"""Models fitted to the sales history: margins, loss risk, forecasts and customer segments."""
