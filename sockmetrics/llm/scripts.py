"""Writing systems that put no spaces between words."""

from __future__ import annotations

#: Inside of a character class, for Python's and Java's regular expressions alike: Thai, Lao, Tibetan, Myanmar, Khmer,
#: kana, bopomofo and Han, with their punctuation and full-width forms.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3000-\u312f\u31a0-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff"
