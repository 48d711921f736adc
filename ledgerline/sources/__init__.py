"""Input tables, payload selection and shape checks, and warehouse storage."""
