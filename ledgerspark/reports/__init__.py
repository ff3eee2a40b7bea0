"""Reports for accountants and auditors. They are derived from the detail tables and are not persisted."""
