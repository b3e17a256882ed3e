"""DataFrame -> DataFrame building blocks of the catalogue pipeline."""
