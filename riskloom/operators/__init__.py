"""Generic DataFrame operators with no lending-specific logic; columns and keys are passed as arguments."""
