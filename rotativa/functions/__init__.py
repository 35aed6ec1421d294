"""Column-level functions: pure Spark expressions that stay inside whole-stage codegen."""
