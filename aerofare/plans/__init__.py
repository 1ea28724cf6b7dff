"""Multi-stage jobs: the layered bronze/silver/gold refresh and incremental loads."""
