"""Texts that operators must take without failing."""

#: Made up for the tests: empty, blank, very long, repeated and unusual texts.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "a b", "A  b\n", "word " * 9_000, "x" * 70_000, "naïve café au lait", "tab\there\x1cand\x85there",
             "▁ literal ▁▁ marks", "<|endoftext|> is text", "漢字かな交じり文", "🙂🙂 emoji\r\nline", "é", "one two three", "one two three"]

#: Made up for the tests: stops and commas next to letters, marks, digits and white space, and white space beyond ASCII.
PUNCTUATED_TEXTS = ["a,b.c", "it's. They'll, we'd.x", "e.\u0301 e\u0301. e,\u0327", "1.5,a.5", "a.,b..  c ., d", "a\u00a0 \u00a0b. c\u2003, d", " .a", "x. \n\n,y.\t", "é.é,É.", "ΑΣ. ΑΣ,Σ"]
