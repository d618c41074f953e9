"""Operators that prepare a text corpus for training language models. See ``README.md`` in this folder."""

from varve.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
