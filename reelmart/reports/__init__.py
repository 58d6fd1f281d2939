"""Dashboard reports built on the star schema."""
