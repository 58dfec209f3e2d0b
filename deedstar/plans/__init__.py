"""Multi-step plans: the warehouse build, incremental loads and publishing."""
