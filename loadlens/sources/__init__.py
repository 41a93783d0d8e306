"""Landing zone readers, and decoders that parse feed payloads, CSV extracts and audit lines into typed rows."""
