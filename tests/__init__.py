"""Library tests. All people, hospitals and drugs in the test data are fictional."""
