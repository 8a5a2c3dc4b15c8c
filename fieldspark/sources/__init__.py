"""Source readers, record hashing and sinks."""
