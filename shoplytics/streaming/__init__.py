"""Incremental counts kept current while export files arrive."""
