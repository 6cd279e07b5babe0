"""Table loading, envelope scans, record decoding and encoding."""
