"""The drug master and its monthly update files."""
