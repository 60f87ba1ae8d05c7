"""Quality tables and accuracy reports."""
