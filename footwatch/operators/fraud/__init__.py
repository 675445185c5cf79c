"""Detection of non-shopper devices: employees, spoofed locations and device farms."""
