"""External data sources: feed formats, the landing zone and payload parsing."""
