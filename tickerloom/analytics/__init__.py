"""Read-only analyses of prices, fundamentals, macro series, news and the landing archive."""
