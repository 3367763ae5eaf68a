"""salesmart.functions"""
