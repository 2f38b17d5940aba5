"""Texts at the edges: missing, blank, short, very long, and with unusual characters."""

ODD_TEXTS = [None, "", "   \n\t ", "one", "one two three", "\n\n\n", "word " * 30_000, "é ñ \U0001F600 ß", "\x00\x1c"]
