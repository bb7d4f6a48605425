"""Native column expressions that run in the JVM and never trigger a shuffle."""
