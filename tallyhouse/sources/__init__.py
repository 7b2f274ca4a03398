"""Reading input tables and writing results: declared schemas, versioned output and file layouts."""
