"""Prepare text corpora for language model training: filter, deduplicate, mix, format and encode.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

from levyline.session import ship_module_to_executors

ship_module_to_executors(__name__)
