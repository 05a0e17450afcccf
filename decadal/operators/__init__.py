"""DataFrame operators: record resolution, panels, growth, forecasts and roll-ups."""
