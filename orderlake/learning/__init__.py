"""Models trained on the loaded data. Each is persisted and loaded from storage for inference."""
