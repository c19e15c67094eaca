"""Jobs: silver cleaning, gold marts, reports and lakehouse publishing."""
