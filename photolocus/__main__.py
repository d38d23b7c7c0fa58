from photolocus.cli import main

main()
