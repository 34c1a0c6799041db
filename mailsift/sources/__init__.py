"""Feed and archive sources: table readers and JSON feed decoding."""
