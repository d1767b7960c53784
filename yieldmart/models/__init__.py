"""Models trained on daily pool closes."""
