"""Multi-step jobs that load or update the registry and then report on the written tables."""
