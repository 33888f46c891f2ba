"""Additional analyses: reconciled metrics, promotions, category rollups and estimates."""
