"""Storage for exports, versioned tables and scratch data on any Hadoop-compatible file system."""
