"""The sales topic: raw records, decoding with rejects, appends and publishing."""
