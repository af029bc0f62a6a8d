"""Text operators for preparing training corpora; nothing else in the library depends on them."""
