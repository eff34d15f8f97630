"""Text corpus preprocessing for language-model training.

Document operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. IDs are only used to label results, so they may be null or duplicated. Operators that
add columns to their input overwrite columns of the same name and pass all others through unchanged.
"""
