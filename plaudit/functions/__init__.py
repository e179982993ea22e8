"""Column expressions. They look at one row, start no job and never leave the JVM."""
