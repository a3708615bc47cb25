"""Plans for handwritten digit images: loading, validation and classification."""
