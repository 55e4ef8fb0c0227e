"""Phone study pipelines that build daily panels and next-day mood forecasts from a long-format log of readings."""
