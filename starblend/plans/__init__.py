"""Multi-stage pipelines that persist their output."""
