"""Landing, profiling and auditing claim files."""
