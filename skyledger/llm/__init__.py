"""Text and training-data operators for very large document collections."""
