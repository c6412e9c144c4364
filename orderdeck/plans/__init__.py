"""The warehouse jobs: star building, audits, reports, dashboard measures,
histories, approximations, baskets, models, loads and incremental merges."""
