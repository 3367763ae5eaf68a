"""salesmart.plans"""
