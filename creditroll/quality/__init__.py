"""Data quality checks that explain how the dumps and crosswalks affect the published figures."""
