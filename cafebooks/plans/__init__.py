"""Reports and ready-made jobs that read a tables folder."""
