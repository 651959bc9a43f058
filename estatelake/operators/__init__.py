"""Table operators (DataFrame -> DataFrame) for every stage of the listing pipeline."""
