"""Reading raw extracts and writing the bronze, silver and gold layers."""
