"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

from tiercast.runtime import register_modules_by_value

register_modules_by_value(__name__)
