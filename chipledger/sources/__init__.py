"""Read declared tables and write them atomically, so an interrupted job cannot corrupt them."""
