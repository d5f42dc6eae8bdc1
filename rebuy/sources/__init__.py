"""Reading input tables and export files; writing predictions."""
