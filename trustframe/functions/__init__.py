"""Column-expression builders: everything here returns a pyspark Column and stays JVM-side."""
