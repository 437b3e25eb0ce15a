"""Job entry points that read from and write to storage. Run with ``python -m trackweave``."""
