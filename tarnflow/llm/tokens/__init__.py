"""Token encoding and decoding, token counting, and packing into training sequences."""
