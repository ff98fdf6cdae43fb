"""Models fitted across symbols: sensitivities, forecasts, peers, clusters and regimes."""
