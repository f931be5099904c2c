"""Whole-warehouse plans: building, publishing, reopening and upserting."""
